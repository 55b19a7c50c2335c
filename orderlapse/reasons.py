"""The five cancellation reason labels, exactly as they appear in the reports."""

UPFRONT = "Upfront Rejection (HD)"
HD_STORE = "HD Store Rejection (Exception)"
CC_STORE = "C&C Store Rejection (Exception)"
CC_FREE = "Click & Collect Store Rejection - Customer chose free delivery"
NOT_COLLECTED = "Ready to Collect Order Not Collected"

REASONS = (UPFRONT, HD_STORE, CC_STORE, CC_FREE, NOT_COLLECTED)

# Short identifier for each reason, used in column names.
SHORT_NAMES = {
    UPFRONT: "upfront",
    HD_STORE: "hd_store",
    CC_STORE: "cc_store",
    CC_FREE: "cc_free",
    NOT_COLLECTED: "not_collected",
}
