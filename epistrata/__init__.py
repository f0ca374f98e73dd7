"""Cohort incidence and drug-outcome screening on Spark.

The package answers three questions about a cohort of people in a common clinical data model:

* how often people enter the cohort per calendar year, gender and ten-year age band
  (:func:`epistrata.plans.incidence.stratified_incidence`),
* how many people enter it per 100,000 person-years of observation
  (:func:`epistrata.plans.incidence.overall_incidence`),
* for every drug, how often new users go on to enter it while exposed and at any later
  observed time (:func:`epistrata.plans.drug_outcome.drug_outcome_summary`).

Every step is a DataFrame-to-DataFrame function built from Spark's own operators, so Catalyst
plans the whole analysis and nothing passes through Python row by row.
"""

from epistrata.sources.cdm import Cdm, load_catalog, load_parquet

__all__ = ["Cdm", "load_catalog", "load_parquet"]
