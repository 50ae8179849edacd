"""Statistical models for the study.

Models are fitted from a few Spark aggregates or with MLlib. Only model parameters, whose number is
independent of the cohort size, are collected to the driver.
"""
