"""Analytics operators: pure functions from DataFrames to DataFrames.

    curate      raw extracts to curated order lines, orders, customers and experiment;
                the analysis window and display labels
    quality     data-quality rules per table, profiles and refresh sanity checks
    metrics     KPIs, monthly metrics, breakdowns, distributions and histograms
    funnel      lifecycle funnel, delivery outcomes, delivery times and late rates
    retention   cohorts, repeat buying, second-order timing, trailing active buyers
    product     seller scorecard and product-metric baselines
    diagnose    size, drivers, segments and cost of a metric drop
    experiment  two-arm tests: sample ratio, z-test, intervals, bootstrap, power, rank test
    inference   t-interval, bootstrap, Welch, effect size, Bayes, fits, KS, power simulation,
                Simpson pairs and regression to the mean
    review_model  expected review score of newly delivered orders
    explore     slicing of the slim window orders
    ranks       cumulative counts of distinct values (global ranks without a one-task window)
    quantiles   exact and approximate quantiles
    resample    bootstrap and with-replacement draws that do not depend on partitioning
    reference_sql  DuckDB statements of what each query returns, used by the tests
"""
