"""Report plans: the student and staff stages, branch reports, audits, publishing."""
