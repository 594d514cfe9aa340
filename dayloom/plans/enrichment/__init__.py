"""Row-level enrichment of fact tables with calendar columns."""
