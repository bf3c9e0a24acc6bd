"""Jobs for processing a cohort's raw genotype files into trait reports."""
