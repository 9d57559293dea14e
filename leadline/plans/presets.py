"""The two lead-cleaning variants as named option sets.

The cleaning script and the cleaning notebook differ in many small rules.
Each difference is an option of an operator; a preset sets all of them to one
variant's behaviour.  ``clean_leads`` and ``suppression_funnel_counts`` take
``SCRIPT`` and ``flag_leads`` takes ``NOTEBOOK`` by default; they read the
country-code rule, key normalisation, call-cap grain and chat rule list from it.
The remaining fields record what each job's structure fixes (drop or flag
mode, the second dedupe key, the buyer key, cooldowns, the mobile check).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CleaningPreset:
    mode: str                  # 'drop' removes suppressed leads, 'flag' adds one boolean per rule
    dedupe_order: str          # 'copy' keeps the first row per delivered key in key order
    country_code: str          # strip_country_code_mode: 'always', 'by_length' or 'never'
    dedupe_after_standardize: str  # key of the second dedupe: 'phone' or 'copy'
    blacklist_normalized: bool  # blacklist_numbers(normalize_keys=...)
    call_keys_normalized: bool  # history operators' normalize_keys
    call_cap_grain: str        # call_cap_counts(grain=...): 'phone_outcome' or 'phone'
    buyer_key: str             # recent-buyer match: 'copy' (email;phone) or 'phone'
    chat_rules: str            # 'literal' or 'corrected' chat cooldown rule list
    chat_block_label: str      # status that suppress_last_chat removes
    cooldowns: bool            # apply call_cooldown and chat_cooldown
    mobile_check: str          # validate_mobile mode: 'filter' or 'flag'


SCRIPT = CleaningPreset(mode="drop", dedupe_order="copy", country_code="always",
                        dedupe_after_standardize="phone", blacklist_normalized=True,
                        call_keys_normalized=False, call_cap_grain="phone_outcome", buyer_key="copy",
                        chat_rules="literal", chat_block_label="Não retornar", cooldowns=False,
                        mobile_check="filter")

NOTEBOOK = CleaningPreset(mode="flag", dedupe_order="copy", country_code="never",
                          dedupe_after_standardize="copy", blacklist_normalized=True,
                          call_keys_normalized=False, call_cap_grain="phone_outcome", buyer_key="phone",
                          chat_rules="literal", chat_block_label="Não_Retorno", cooldowns=True,
                          mobile_check="flag")

PRESETS = {"script": SCRIPT, "notebook": NOTEBOOK}
