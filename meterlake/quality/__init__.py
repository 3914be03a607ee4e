"""Data quality checks for landing files, validated trips and published layers."""
