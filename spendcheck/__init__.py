"""spendcheck: spending-audit tests as Spark DataFrame transformations.

The library lands raw contract-award pages and procure-to-pay ledger tables, cleans them, and runs
audit tests on them: vendor concentration, near-duplicate payments, fiscal year-end timing,
Benford's law, segregation of duties and the three-way match, plus screens and report tables built
on them. Every finding is a lead for review, not proof of wrongdoing.
"""

__version__ = "0.1.0"
