"""Tests for the fieldmetrics library."""
