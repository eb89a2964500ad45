"""Jobs for incremental table updates, change history and point-in-time reporting."""
