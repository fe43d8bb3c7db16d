"""Pipelines that load warehouse management system (WMS) XML feeds into staging and flattened tables."""
