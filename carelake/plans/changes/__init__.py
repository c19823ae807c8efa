"""Change-request handlers: the rules that decide, and the writers of what they change."""
