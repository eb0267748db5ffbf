"""cohortlake: clinical-trial extraction, pseudonymization and harmonization on Spark DataFrames.

The library turns landed trial documents (arms, enrolment records, nested patient and assignment
documents, an ID mapping and sequencing-file listings) into linked, pseudonymized node tables and
cleaned loader tables, and audits and compares the results. Every step is a DataFrame -> DataFrame
function; the jobs in ``cohortlake.plans.jobs`` write the outputs.
"""

from cohortlake.settings import Settings

__all__ = ["Settings"]
