"""Statistical models of visitor behaviour.

Spark aggregates the data into the statistics each model needs and applies the fitted model as a column
expression. Only parameters and bounded-size summaries are collected to the driver.
"""
