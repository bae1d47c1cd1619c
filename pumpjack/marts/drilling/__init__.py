"""Drilling mart: drilling and workover jobs, costs, rig time and downhole equipment."""
