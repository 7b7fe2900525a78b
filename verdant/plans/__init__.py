"""Jobs over the serving tables: each takes a session and the folder holding
the tables, and returns a DataFrame.  Jobs that can be stated in SQL carry
that SQL beside them as a reference for tests."""
