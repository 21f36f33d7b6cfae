"""cohortlens: survey and cohort analytics as composable Spark DataFrame jobs.

The package turns yearly statistical deliveries (labour-force grids, degree
completions, enrolment counts, weighted survey microdata and company
disclosures) into published tables: weighted shares, plain and weighted
medians, suppressed cells, wave-to-wave changes, reporting gaps and nested
chart documents.

Layout:
    functions  - column expressions (cleaning, recodes, rounding, shares)
    operators  - DataFrame -> DataFrame building blocks (estimates,
                 suppression, reshaping, trends, harmonisation, upserts)
    sources    - table readers, file decoders and sinks
    plans      - the analyses and whole jobs, one module per dataset
    streaming  - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
