"""The trusted layer: four marts with a fixed grain, ready for BI and CRM."""
