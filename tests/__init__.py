"""Tests for the lapsewatch package."""
