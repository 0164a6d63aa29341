"""Batch jobs and reports, one package per subject area.

Each package's ``queries`` module runs them on a directory of source tables, and its ``sql`` directory
holds the equivalent reference SQL that the tests compare results against.
"""
