from tests.conftest import *  # the shared Spark session and data folders
