"""Readers and writers: files (``files``), stored tables (``tables``) and databases
over JDBC (``jdbc``)."""
