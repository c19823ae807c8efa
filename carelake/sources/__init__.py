"""Reading the clinic tables and the change-request inbox with declared schemas."""
