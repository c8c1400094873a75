"""Reports beyond the daily marts. Most consume `operators.events.impression_facts` output."""
