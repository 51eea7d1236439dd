"""Tip prediction with MLlib: feature preparation, a linear regression, and batch scoring."""
