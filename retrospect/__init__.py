"""Learning-history analytics on Spark.

Turns a tutoring business's enrolment, withdrawal, class, session and staff
tables into retrospective profiles of every student and every lead teacher or
tutor as of a chosen cutoff day, plus the branch-level reports, audits,
backfills, publishing steps and streaming jobs built around them.

Every public job is a DataFrame-to-DataFrame function; Spark plans and runs
all of the work.
"""

from retrospect.config import DEFAULT_AS_OF, ReportConfig

__all__ = ["DEFAULT_AS_OF", "ReportConfig"]
