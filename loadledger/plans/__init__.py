"""Batch jobs that write data: the audited load and maintenance of its published output."""
