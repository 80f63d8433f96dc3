"""Jobs that compose operators with a store and a sender."""
