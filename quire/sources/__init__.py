"""Readers and writers: sheet files, workbooks, archives, entity JSON."""
