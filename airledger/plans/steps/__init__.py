"""Individual load and view steps that can be run standalone to inspect their output."""
