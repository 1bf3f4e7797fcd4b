"""Reusable operators: relational building blocks, table contracts and iterative graph operators."""
