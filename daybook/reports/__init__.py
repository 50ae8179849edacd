"""Build, store and render each participant's end-of-study report."""
