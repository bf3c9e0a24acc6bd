"""Analysis of users' starred code repositories."""
