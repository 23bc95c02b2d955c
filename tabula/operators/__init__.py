"""Reusable DataFrame operators.

* ``numbering``  -- distributed row numbers, ntile buckets, bucketed running sums and lags.
* ``cleaning``   -- conditional and joined rewrites, defaults, fills and deduplication.
* ``integrity``  -- key, row-rule and foreign-key checks; cascade-delete plans.
* ``profiling``  -- schema, missing values, duplicates, quantiles, histograms, densities,
  box statistics, outliers, correlations and line series.
* ``extraction`` -- product records from stored catalogue pages.
* ``banding``    -- body mass index scores, bands and risk labels.
* ``routing``    -- file-sorting plans by name rules.
"""
