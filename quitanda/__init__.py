"""Spark jobs for an online marketplace's order data.

Cleans the raw customer, product, order and order-line exports, loads a star schema, builds
staging models and marts, reports on them, and checks them with declarative data tests.
"""
