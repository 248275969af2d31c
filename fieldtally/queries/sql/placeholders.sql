SELECT unnest([
    '0', '00', '0000000000', '00000000000', '08000000000', 'none', 'no', 'nil', 'na', 'n/a', 'unknown'
]) AS placeholder
