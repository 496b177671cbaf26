"""Batch analyses, with one package per subject area.

Each package contains modules of DataFrame transformations, a `jobs` module that runs them by name
against a directory of tables, and `.sql` files with equivalent reference queries for the tests.
"""
