"""Column expressions shared by the operators; all are Spark built-ins."""

from tallysheet.functions.exprs import *
