"""Batch jobs that store their results. Each can be stopped and run again without harm.

A job takes the session, the source and an ``output`` folder, and returns a DataFrame read from what
it stored. Without ``output`` it is a trial run into a scratch folder that ends with the application.
"""
