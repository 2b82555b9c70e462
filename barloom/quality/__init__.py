"""Quality checks on ingested data: validity, completeness, revisions and source reconciliation."""
