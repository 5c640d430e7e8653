"""meritgrid: accountability scorecards as Spark DataFrame jobs.

Raw records about schools and students (test counts, value-added estimates,
enrollment spells, English-proficiency results) are cleaned, deduplicated,
fanned out into overlapping subgroups, aggregated with small-cell
suppression, turned into rates, targets, confidence bounds and peer
percentiles, graded A-F per indicator, and combined into weighted scores,
designations and a final letter per school.

Layout:
  functions/  Column expressions (exact rounding, rates, bounds, targets, letters)
  operators/  DataFrame -> DataFrame building blocks (dedup, rollups, ranking, reshaping)
  sources/    Declared schemas, readers, ingest jobs and writers
  plans/      Indicator and scorecard jobs built from the operators
  streaming/  Streaming and incremental (upsert) versions of the absence jobs
  jobs.py     One function per job taking (spark, data_dir)
"""

__all__ = ["policy"]
