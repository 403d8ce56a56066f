"""End-to-end jobs: each reads a source folder and composes the operators."""
