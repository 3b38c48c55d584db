"""End-to-end jobs that chain the operators over one warehouse folder."""
