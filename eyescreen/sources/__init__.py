"""Readers and writers: input tables, CSV and photo folders, result tables, the upload store and the submission log."""
