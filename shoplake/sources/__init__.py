"""Sources and sinks: topic tables, rule tables, landing folders and routed outputs."""
