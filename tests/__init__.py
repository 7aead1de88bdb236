"""Tests for the clickledger library."""
