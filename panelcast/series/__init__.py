"""Time series descriptors for many short series or a few very long ones."""
