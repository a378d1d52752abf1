"""Reading and writing: tables, XML, files, delimited exports and range loads."""
