"""Relational building blocks composed by the jobs in ``payvault.plans``."""
