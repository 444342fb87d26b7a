"""Care, enrollment and claims analytics that supplement the standard reports."""
