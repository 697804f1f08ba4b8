"""Tests for the corpus jobs. All test texts are synthetic."""
