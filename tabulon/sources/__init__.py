"""Readers for the raw inputs."""
