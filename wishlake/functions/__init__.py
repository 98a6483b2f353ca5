"""Reusable column expressions. Invalid input yields null instead of raising, regardless of ANSI mode."""
