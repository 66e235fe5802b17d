"""DuckDB statements that state what some queries return.

They are independent descriptions of the results, used to test the Spark plans
over the same input tables registered as views under their table names.  Only
queries whose result SQL can state exactly have a statement.
"""

from __future__ import annotations

from charweave.plans.sql import books, maintenance, saved
