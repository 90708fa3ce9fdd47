"""DataFrame-to-DataFrame operators: row steps, timelines, prefix scans, audits."""
