"""Jobs that connect operators to caller-specified sources and sinks."""
