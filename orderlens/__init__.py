"""orderlens: marketplace order and experiment analytics on Spark.

The package turns raw marketplace extracts (orders, lines, payments, reviews,
buyers, catalogue) and the unit table of a two-arm experiment into validated
curated tables, and offers DataFrame-in / DataFrame-out operators for business
KPIs, cohort retention, fulfilment funnels, seller quality, metric-drop
investigation, A/B testing and statistical inference.

Layout:
    sources    readers and writers (raw extracts, curated tables, exports)
    functions  column-level helpers (rounding, distributions, labels, hashing)
    operators  the analytics operators, one module per subject
    plans      end-to-end jobs over a data folder, the build and the readouts
    streaming  incremental versions of the monthly metrics
"""

__version__ = "0.1.0"
