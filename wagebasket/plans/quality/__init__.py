"""Source validation, quarantine and audits that check the study's implicit assumptions."""
