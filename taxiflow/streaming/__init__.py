"""Tables kept up to date while records arrive."""
