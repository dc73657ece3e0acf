"""DataFrame -> DataFrame operators: reports, audits, contract analytics,
record versions, sketches and graph jobs."""
