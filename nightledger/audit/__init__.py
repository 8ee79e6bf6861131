"""Data-quality checks on sources, feeds and facts, for issues that the loads do not reject."""
