"""DataFrame-to-DataFrame operators: document versions, fact tables, reports and audits."""
