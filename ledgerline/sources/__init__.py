"""Sources and sinks: typed table loads, appends, keyed upserts and metric publication."""
