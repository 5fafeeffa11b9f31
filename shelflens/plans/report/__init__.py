"""The brand report: its three sections, the full document, and the jobs that persist reports."""
