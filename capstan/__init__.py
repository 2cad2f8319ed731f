"""capstan: Spark-native forecasting, master-data and report-publishing jobs.

The library turns raw landing tables into data products with DataFrame plans:

* capacity forecasting: per-series linear trends projected over a period grid and
  capped year by year at a required capacity (:mod:`capstan.plans.forecast`);
* spare-parts master data: versioned ERP records resolved into an equipment master,
  a flattened equipment hierarchy and a priced, classified bill of materials
  (:mod:`capstan.plans.equipment`, :mod:`capstan.plans.bom`);
* report publishing: staged, failure-safe reloads of report tables from catalog views
  (:mod:`capstan.plans.reports`).

Reusable building blocks live in :mod:`capstan.functions` (column expressions) and
:mod:`capstan.operators` (DataFrame operators).
"""

__version__ = "0.1.0"
