"""Compositions of operators: staging, batch import and the registered jobs."""
