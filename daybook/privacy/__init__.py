"""De-identified data releases and data erasure for withdrawn participants."""
