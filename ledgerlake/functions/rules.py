"""Fixed vocabularies of the accounting model, kept as plain data.

Everything here is small, literal and ordered as a user reads it: the default
account classification rules, the header alias table, the file-type
signatures and the manual-category placement map.  Operators turn these lists
into Column expressions (``CASE WHEN`` chains, literal maps) so they run inside
whole-stage codegen instead of through joins or Python.
"""

from __future__ import annotations

# Default classification rules, evaluated in this order, first match wins.
# (match_type, match_value, financial_statement, category, sub_category,
#  grouping_label, sort_order, is_contra).  "code_range" is inclusive on the
# numeric value of the code; "account_type" compares case-insensitively.
CLASSIFICATION_RULES = [
    ("code_range", (1000, 1099), "BS", "Assets", "Current Assets", "Cash & Cash Equivalents", 100, False),
    ("code_range", (1100, 1199), "BS", "Assets", "Current Assets", "Trade Receivables", 110, False),
    ("code_range", (1200, 1249), "BS", "Assets", "Current Assets", "Inventories", 120, False),
    ("code_range", (1250, 1399), "BS", "Assets", "Current Assets", "Prepayments & Other Current Assets", 130, False),
    ("code_range", (1400, 1499), "BS", "Assets", "Non-Current Assets", "Intangible Assets", 200, False),
    ("account_type", "Contra-Asset", "BS", "Assets", "Non-Current Assets", "Accumulated Depreciation", 215, True),
    ("code_range", (1500, 1549), "BS", "Assets", "Non-Current Assets", "Property, Plant & Equipment — Cost", 210, False),
    ("code_range", (1550, 1999), "BS", "Assets", "Non-Current Assets", "Other Non-Current Assets", 220, False),
    ("code_range", (2000, 2099), "BS", "Liabilities", "Current Liabilities", "Trade Payables", 300, False),
    ("code_range", (2100, 2199), "BS", "Liabilities", "Current Liabilities", "Accrued Liabilities", 310, False),
    ("code_range", (2200, 2299), "BS", "Liabilities", "Non-Current Liabilities", "Interest-Bearing Loans & Borrowings", 400, False),
    ("code_range", (2300, 2399), "BS", "Liabilities", "Current Liabilities", "Tax Payables", 320, False),
    ("code_range", (2400, 2999), "BS", "Liabilities", "Current Liabilities", "Other Current Liabilities", 330, False),
    ("code_range", (3000, 3099), "BS", "Equity", "Paid-In Capital", "Share Capital", 500, False),
    ("code_range", (3100, 3199), "BS", "Equity", "Retained Earnings", "Retained Earnings", 510, False),
    ("code_range", (3200, 3999), "BS", "Equity", "Other Reserves", "Other Reserves", 520, False),
    ("code_range", (4000, 4099), "IS", "Revenue", "Sales Revenue", "Sales Revenue", 600, False),
    ("code_range", (4100, 4199), "IS", "Revenue", "Service Revenue", "Service Revenue", 610, False),
    ("code_range", (4200, 4999), "IS", "Revenue", "Other Income", "Other Income", 620, False),
    ("code_range", (5000, 5099), "IS", "Cost of Sales", "Cost of Goods Sold", "Cost of Goods Sold", 700, False),
    ("code_range", (5100, 5199), "IS", "Operating Expenses", "Staff Costs", "Salaries & Employee Benefits", 800, False),
    ("code_range", (5200, 5299), "IS", "Operating Expenses", "Occupancy Costs", "Rent & Occupancy", 810, False),
    ("code_range", (5300, 5399), "IS", "Operating Expenses", "Utilities", "Utilities", 820, False),
    ("code_range", (5400, 5499), "IS", "Operating Expenses", "Depreciation & Amortisation", "Depreciation & Amortisation", 830, False),
    ("code_range", (5500, 5599), "IS", "Operating Expenses", "Administration", "Office & Administration", 840, False),
    ("code_range", (5600, 5699), "IS", "Operating Expenses", "Administration", "Insurance", 850, False),
    ("code_range", (5700, 5799), "IS", "Finance Costs", "Interest Expense", "Interest Expense", 900, False),
    ("code_range", (5800, 5899), "IS", "Finance Costs", "Bank Charges", "Bank Charges", 910, False),
    ("code_range", (5900, 5999), "IS", "Operating Expenses", "Selling & Marketing", "Advertising & Marketing", 860, False),
    ("code_range", (6000, 6099), "IS", "Operating Expenses", "Repairs & Maintenance", "Repairs & Maintenance", 870, False),
    ("code_range", (6100, 6999), "IS", "Operating Expenses", "Other Expenses", "Miscellaneous Expenses", 880, False),
]

# A company's own rules, tried before the default ones when results are restated.
COMPANY_RULES = [
    ("account_name", "wages", "IS", "Cost of Sales", "Direct Labour", "Direct Labour", 705, False),
    ("account_type", "Revenue", "IS", "Revenue", "Sales Revenue", "Sales Revenue", 600, False),
]

# Header aliases per canonical field (compared case-insensitively, then with
# everything but a-z and 0-9 removed).  Listed in definition order: where an
# alias belongs to two fields ("Description") the later field wins.
HEADER_ALIASES = [
    ("account_code", ["Account Code", "Acct No", "Account No", "Account Number", "GL Code", "Code", "Acc Code", "Acct Code"]),
    ("account_name", ["Account Name", "Account Description", "Description", "Name", "Acc Name", "Acct Name"]),
    ("account_type", ["Account Type", "Type", "Category", "Account Category", "Classification", "Acct Type"]),
    ("normal_balance", ["Normal Balance", "Dr/Cr", "Balance Type"]),
    ("txn_no", ["Txn No", "Transaction No", "Txn ID", "Transaction ID", "Entry No", "Journal No"]),
    ("date", ["Date", "Transaction Date", "Txn Date", "Posting Date", "GL Date", "Value Date"]),
    ("voucher_no", ["Voucher No", "Voucher", "Ref", "Reference", "Journal Ref", "Doc No", "Document No"]),
    ("narration", ["Narration", "Description", "Particulars", "Memo", "Details", "Remarks"]),
    ("debit", ["Debit", "Dr", "Debit Amount", "Dr Amount", "Debit $"]),
    ("credit", ["Credit", "Cr", "Credit Amount", "Cr Amount", "Credit $"]),
    ("opening_debit", ["Opening Debit", "Op Debit", "OB Debit", "Opening Dr"]),
    ("opening_credit", ["Opening Credit", "Op Credit", "OB Credit", "Opening Cr"]),
    ("period_debit", ["Period Debit", "Movement Debit", "Activity Debit", "Mvt Dr", "Period Dr"]),
    ("period_credit", ["Period Credit", "Movement Credit", "Activity Credit", "Mvt Cr", "Period Cr"]),
    ("bank_debit", ["Withdrawal", "Withdrawals", "Money Out", "Paid Out", "Payments Out", "Amount Out"]),
    ("bank_credit", ["Deposit", "Deposits", "Money In", "Paid In", "Amount In"]),
    ("bank_amount", ["Amount", "Transaction Amount", "Txn Amount", "Value"]),
    ("bank_balance", ["Balance", "Running Balance", "Closing Balance", "Ledger Balance", "Available Balance"]),
    ("closing_debit", ["Closing Debit", "Cl Debit", "CB Debit", "Closing Dr", "Debit Balance"]),
    ("closing_credit", ["Closing Credit", "Cl Credit", "CB Credit", "Closing Cr", "Credit Balance"]),
]

CANONICAL_FIELDS = [field for field, _ in HEADER_ALIASES]

# File-type signatures: (type, required fields, supporting fields), tried in
# this order; the first type wins ties.
FILE_SIGNATURES = [
    ("general_ledger", ["account_code", "debit", "credit"],
     ["txn_no", "date", "voucher_no", "narration", "account_name"]),
    ("trial_balance", ["account_code", "closing_debit", "closing_credit"],
     ["account_name", "opening_debit", "opening_credit", "period_debit", "period_credit"]),
    ("chart_of_accounts", ["account_code", "account_name", "account_type"],
     ["normal_balance"]),
    ("opening_trial_balance", ["account_code", "opening_debit", "opening_credit"],
     ["account_name", "period_debit", "period_credit"]),
    ("bank_statement", ["date", "bank_balance"],
     ["bank_debit", "bank_credit", "bank_amount", "narration", "voucher_no"]),
]

# Minimum signature score below which a file is "other".
FILE_TYPE_MIN_SCORE = 0.3

# Role guessed from file-name tokens, first rule wins.
ROLE_TOKENS = [
    ("chart_of_accounts", ["coa", "chart"]),
    ("opening_trial_balance", ["otb", "opening"]),
    ("general_ledger", ["gl", "ledger"]),
    ("trial_balance", ["tb", "trial"]),
    ("bank_statement", ["bank", "statement"]),
    ("budget", ["budget"]),
]

# User categories for manually mapped accounts and their statement placement:
# (category, financial_statement, category, sub_category).  "Other" places
# nowhere.
MANUAL_CATEGORIES = ["Asset", "Liability", "Equity", "Revenue", "COGS", "Expense", "Other"]
MANUAL_PLACEMENT = [
    ("Asset", "BS", "Assets", "Current Assets"),
    ("Liability", "BS", "Liabilities", "Current Liabilities"),
    ("Equity", "BS", "Equity", "Paid-In Capital"),
    ("Revenue", "IS", "Revenue", None),
    ("COGS", "IS", "Cost of Sales", None),
    ("Expense", "IS", "Operating Expenses", None),
]

# Text values that mean "no value" in delivered files.
NULL_TOKENS = ["", "nan", "none", "<na>"]
BLANK_TOKENS = ["", "nan", "none", "<na>", "nat", "null"]

# Budget growth factors applied to a base year's actuals.
BUDGET_FACTORS = {
    "Revenue": "1.10",
    "Cost of Sales": "1.05",
    "Salaries & Employee Benefits": "0.70",
    "Operating Expenses": "0.95",
    "Finance Costs": "1.00",
}

# Period-close checklist items in presentation order.
CLOSE_CHECKLIST_ITEMS = [
    "Bank Reconciliation",
    "Accounts Receivable Reconciliation",
    "Accounts Payable Reconciliation",
    "Inventory Reconciliation",
    "Fixed Asset Reconciliation",
    "Accruals Review",
    "Prepayments Review",
    "Depreciation",
    "Payroll & Salaries",
    "Tax Review (Income Tax & VAT/GST)",
    "Suspense Account Clearance",
    "Intercompany Reconciliation",
    "Trial Balance Review",
    "Financial Statement Review",
]

SEVERITY_ORDER = ["CRITICAL", "WARNING", "WATCH", "POSITIVE", "INFO"]
