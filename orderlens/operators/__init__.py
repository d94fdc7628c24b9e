"""Analyses as DataFrame -> DataFrame functions over typed orders."""
